"""Analysis of the features that distinguish hit songs from other charting songs."""
