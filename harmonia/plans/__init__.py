"""Plans: the conversion context and the batch jobs built on it."""
