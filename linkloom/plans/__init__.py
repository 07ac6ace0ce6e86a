"""Batch jobs that compose sources and operators into complete exports."""
