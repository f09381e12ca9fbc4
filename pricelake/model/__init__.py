"""The price model: features, split, random forest, errors and the runs table."""
