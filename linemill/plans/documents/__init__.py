"""Plain text documents, some of which are labelled in a separate table."""
