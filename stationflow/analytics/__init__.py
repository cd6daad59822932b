"""Weather analytics over stored observations. Implausible values are included as is."""
