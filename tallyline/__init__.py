"""PySpark jobs that count, rank and analyse text, login logs and weather-station files."""

__version__ = "0.1.0"
