"""Feature preparation, random forest training and tuning, and the text sentiment model."""
