"""Registry queries expressed as DataFrame plans. These modules do not publish output."""
