"""An exact similarity join of documents on their sets of word n-grams."""
