"""Feature encoding: min-max scaling, one-hot encoding and TF-IDF."""
