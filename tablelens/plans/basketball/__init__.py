"""Analysis of top basketball players by height, weight, country, college, team and peak age."""
