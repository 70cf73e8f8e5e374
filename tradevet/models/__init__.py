"""Machine learning and statistical checks for errors that validation rules do not cover."""
