"""The jobs, one module per input: prose words, traffic logs, job postings,
service orders and folder trees.  Each offers DataFrame functions, queries over
a folder of tables, and writing jobs from input to output locations."""
