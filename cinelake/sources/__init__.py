"""Reading raw inputs, parsing them into typed rows, and lake table I/O."""
