"""Storage-agnostic DataFrame-to-DataFrame transformations."""
