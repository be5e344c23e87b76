"""Business rules of the record system as DataFrame transformations. Nothing here publishes output."""
