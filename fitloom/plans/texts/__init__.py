"""Text processing jobs for documents, web pages and email."""
