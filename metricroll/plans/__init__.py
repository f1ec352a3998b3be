"""Stateful batch jobs that can be interrupted and resumed at any point."""
