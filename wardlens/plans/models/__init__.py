"""Machine learning models. Parameters are kept in tables because they scale with location count."""
