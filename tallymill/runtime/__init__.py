"""What every job needs from the cluster: a session, storage, scratch space and threads."""
