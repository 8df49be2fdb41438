from cohortvalue.cli import main

main()
