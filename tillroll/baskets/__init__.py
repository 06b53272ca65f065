"""Market basket analysis. A check contains a product if its total quantity is positive."""
