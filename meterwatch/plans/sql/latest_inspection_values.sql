SELECT * FROM latestvalues
