"""Jobs that turn archived scores into verdicts, episodes and incidents."""
