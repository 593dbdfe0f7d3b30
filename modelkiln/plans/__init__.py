"""End-to-end batch jobs that read from input paths and publish their results."""
