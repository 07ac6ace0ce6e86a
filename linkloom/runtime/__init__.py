"""What jobs need from their environment: a session, shared storage and concurrency."""
