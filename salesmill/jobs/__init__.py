"""The phases of the daily run, each of which reads from and writes to directories."""
