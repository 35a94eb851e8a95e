"""Detection of spoofed satellite-navigation signals in large tables of receiver readings."""

__version__ = "0.1.0"
