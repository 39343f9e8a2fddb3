"""Column expressions shared by the jobs: money, time, JSON and text rules."""
