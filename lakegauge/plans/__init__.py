"""End-to-end jobs that orchestrate operators, record results and decide which steps a restart can skip."""
