"""Layered plans: staging, intermediate, marts, reports, checks and insights."""
