"""Jobs that turn raw crawls and documents into language-model training data."""
