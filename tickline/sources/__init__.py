"""Reading and writing the tables and topics the jobs work on."""
