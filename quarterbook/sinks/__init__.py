"""Output sinks: versioned tables, file exports, the landing zone and the relational database."""
