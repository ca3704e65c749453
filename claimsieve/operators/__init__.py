"""Rules and analyses implemented as DataFrame transformations."""
