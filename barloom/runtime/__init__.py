"""What jobs need from the cluster: a session, shared scratch space, size checks and threads."""
