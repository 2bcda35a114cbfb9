"""Card feature definitions, implemented as DataFrame transformations."""
