"""Trip pipeline operators: pure DataFrame -> DataFrame functions composed with ``transform``."""
