"""Jobs that build model inputs."""
