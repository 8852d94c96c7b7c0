"""Classification of near-Earth asteroids as hazardous or harmless."""
