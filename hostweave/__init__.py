"""Network-flow cleaning, host graphs and graph neural networks for intrusion detection, on Spark."""

__version__ = "0.1.0"
