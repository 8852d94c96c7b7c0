"""Analysis of climate effects on agriculture and prediction of their economic impact."""
