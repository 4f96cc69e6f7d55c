"""End-to-end jobs that read input folders, apply operators, write results and report rejected inputs."""
