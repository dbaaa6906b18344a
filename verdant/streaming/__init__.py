"""The stream jobs: windowed word counts, running totals, capture and relay."""
