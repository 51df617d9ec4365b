"""Jobs that select features, fit and compare models and write submissions."""
