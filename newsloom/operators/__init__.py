"""DataFrame-to-DataFrame transformations that implement the business logic, independent of where tables are stored."""
