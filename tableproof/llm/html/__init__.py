"""Extract the main text from web pages."""
