"""The network of artists who are credited on the same tracks."""
