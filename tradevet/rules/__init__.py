"""Business rules, validation suites and validation reports."""
