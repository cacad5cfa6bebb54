"""DataFrame transformations that implement the business rules, and their shared building blocks."""
