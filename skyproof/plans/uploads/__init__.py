"""Jobs that process the CSV captures uploaded by receivers."""
