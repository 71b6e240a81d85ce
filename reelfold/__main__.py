from reelfold.cli import main

main()
