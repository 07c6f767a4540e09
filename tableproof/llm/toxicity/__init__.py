"""Score toxicity by how much better a text compresses with a dictionary trained on toxic text."""
