"""Transform raw JSON into clean records: explode pages, validate, flatten and clean."""
