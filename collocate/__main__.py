from collocate.cli import main

main()
