"""Feature preparation, nearest-neighbour search, classifiers and evaluation."""
