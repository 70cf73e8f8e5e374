"""DataFrame-to-DataFrame transformations with no side effects on job output."""
