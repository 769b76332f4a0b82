"""Land-acquisition compensation on Spark: find the parcels a planned road affects and the amount due to each owner."""

__version__ = "0.1.0"
