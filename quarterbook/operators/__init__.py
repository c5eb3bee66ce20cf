"""DataFrame transformations that turn raw ledger lines into the serving tables."""
