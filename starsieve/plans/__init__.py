"""End-to-end batch jobs. Each publishes its tables as a single release in an output folder."""
