"""Readers for governance inputs and catalog exports."""
