"""Loading typed uploads into the employee table while enforcing its constraints."""
