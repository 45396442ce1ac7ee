"""Jobs for comments labelled with six abuse categories, and the classifiers trained on them."""
