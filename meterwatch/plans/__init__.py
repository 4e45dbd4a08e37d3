"""The facts and the analytics built on them."""
