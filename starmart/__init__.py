"""A quarterly star schema of births, pay and kindergarten places, built and analysed on Spark."""

__version__ = "0.1.0"
