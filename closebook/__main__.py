from closebook.cli import main

main()
