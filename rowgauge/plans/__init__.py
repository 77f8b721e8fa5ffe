"""End-to-end jobs that combine operators and publish the results to an output folder."""
