"""Reports kept current while feed files keep landing."""
