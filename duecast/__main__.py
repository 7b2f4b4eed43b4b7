from duecast.cli import main

main()
