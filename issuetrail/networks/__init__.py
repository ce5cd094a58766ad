"""Graph analyses of the relationships between projects, issues and users."""
