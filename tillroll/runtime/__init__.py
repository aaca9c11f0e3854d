"""What every job needs from its surroundings: a session, file system metadata, scratch space and threads."""
