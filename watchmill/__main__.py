from watchmill.cli import main

main()
